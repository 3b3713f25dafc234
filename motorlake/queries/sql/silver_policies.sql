-- uses: all_policies
SELECT * EXCLUDE (extract_ts) FROM all_policies WHERE extract_ts IS NULL
