-- uses: burn_flag_backfill
SELECT * FROM burn_flag_backfill
