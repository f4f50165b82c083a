"""Archive landing in DuckDB SQL."""

from replaylake.plans.crawl.links_sql import CRAWL_CTES

LAND_ARCHIVES = f"""
WITH {CRAWL_CTES}
SELECT archive_path, ds, demo_url, count(*) OVER (PARTITION BY archive_path) AS n_writes,
       octet_length(bytes) AS size_bytes, sha256(bytes) AS sha256
FROM downloads WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY archive_path ORDER BY site DESC, pos DESC) = 1"""
