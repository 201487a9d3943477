SELECT seq, user_id, ad_id, province, make_timestamp(ts * 1000000) AS event_time
FROM ad_clicks WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
