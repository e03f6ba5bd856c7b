-- uses: live_validation
SELECT raw_key, run_id, reasons, payload FROM live_validation WHERE reasons <> ''
