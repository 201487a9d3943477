SELECT seq, channel, behavior, make_timestamp(ts_ms * 1000) AS event_time FROM channel_events
