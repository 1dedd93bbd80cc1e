-- uses: entry_reasons
SELECT * EXCLUDE (reason) FROM entry_reasons WHERE reason = 'kept'
