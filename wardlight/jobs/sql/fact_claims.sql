SELECT * EXCLUDE (ingest_seq, received_at) FROM claims
