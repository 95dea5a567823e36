SELECT * FROM archive_listing
