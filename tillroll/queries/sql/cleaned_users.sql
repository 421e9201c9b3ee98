-- uses: parsed_users
SELECT * EXCLUDE (line_id) FROM parsed_users
