SELECT seq_no, partition_key, date_trunc('hour', make_timestamp(epoch_us(arrived_at))) AS arrival_hour, payload
FROM stream_records
