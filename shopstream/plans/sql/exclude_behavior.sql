SELECT seq, channel, behavior, ts_ms FROM channel_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'
