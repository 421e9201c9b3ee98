-- uses: build_model
SELECT table_name, record_count FROM build_model
