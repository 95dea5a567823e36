-- Both ledgers of feed {0}.
SELECT 'student' AS ledger, * FROM {0}_student_ledger
UNION ALL
SELECT 'grade', * FROM {0}_grade_ledger
