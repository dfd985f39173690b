-- verify_checksums: delivered file sizes and SHA-256 digests against the published manifest.
WITH l AS (
    SELECT 'landing/loan_tape/' || file_name AS path, CAST(bytes AS BIGINT) AS expected_bytes, lower(sha256) AS expected_sha256 FROM file_manifest
), d AS (
    SELECT path, CAST(length AS BIGINT) AS actual_bytes, sha256(content) AS actual_sha256 FROM tape_files
), b AS (
    SELECT coalesce(l.path, d.path) AS path, l.path IS NOT NULL AS listed, d.path IS NOT NULL AS delivered,
           expected_bytes, actual_bytes, expected_sha256, actual_sha256
    FROM l FULL OUTER JOIN d ON l.path = d.path
)
SELECT *, CASE WHEN listed AND NOT delivered THEN 'missing'
               WHEN delivered AND NOT listed THEN 'unlisted'
               WHEN expected_bytes <> actual_bytes THEN 'size_mismatch'
               WHEN expected_sha256 IS NULL THEN 'unverified'
               WHEN expected_sha256 <> lower(actual_sha256) THEN 'checksum_mismatch'
               ELSE 'ok' END AS status
FROM b
