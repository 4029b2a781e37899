SELECT make_timestamp(epoch_us(ts)) AS ts, meter_id, event_type, detail FROM meter_events
