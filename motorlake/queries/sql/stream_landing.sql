-- uses: decoded_messages
SELECT * EXCLUDE (body_bytes, is_object) FROM decoded_messages
