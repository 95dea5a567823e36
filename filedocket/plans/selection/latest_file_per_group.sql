SELECT * FROM {{winning_rows archive_listing}}
