SELECT * FROM {{changed_files}}
