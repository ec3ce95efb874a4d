SELECT key_kind, key_value, occurrences, extra_records, first_record_id FROM repeated_keys
