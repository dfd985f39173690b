-- failed_checks: reconciliation checks that block the build gate (passed is false).
-- uses: reconciliation_checks
SELECT * FROM reconciliation_checks WHERE passed = false
