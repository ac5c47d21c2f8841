-- The newest well-formed file of each CVE, with its main container parsed.
-- uses: cve_deliveries
SELECT *, from_json(body -> '$.containers.cna', '{
    "descriptions": [{"lang": "VARCHAR", "value": "VARCHAR"}],
    "metrics": [{
        "cvssV3_1": {"baseScore": "DOUBLE", "baseSeverity": "VARCHAR"},
        "cvssV3_0": {"baseScore": "DOUBLE", "baseSeverity": "VARCHAR"},
        "cvssV2_0": {"baseScore": "DOUBLE", "baseSeverity": "VARCHAR"}}],
    "affected": [{"vendor": "VARCHAR", "product": "VARCHAR", "versions": [{"version": "VARCHAR"}]}],
    "references": [{"url": "VARCHAR"}],
    "problemTypes": [{"descriptions": [{"cweId": "VARCHAR"}]}]}') AS cna
FROM cve_deliveries
QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY collected_at DESC, file_id DESC) = 1
