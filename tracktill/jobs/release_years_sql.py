"""DuckDB SQL for adding and backfilling the album release year column."""

ADD_COLUMN = "SELECT *, CAST(NULL AS INTEGER) AS ReleaseYear FROM album"

ALBUM_RELEASE_BACKFILL = """
WITH plausible AS (
    SELECT *, TRY_CAST(release_year AS INTEGER) AS ReleaseYear FROM album_release
    WHERE REGEXP_FULL_MATCH(release_year, ' *[0-9]{4} *') AND ReleaseYear BETWEEN 1900 AND 2020)
SELECT DISTINCT ON (album_id) album_id, title, artist_id, ReleaseYear
FROM album LEFT JOIN plausible USING (album_id)
ORDER BY album_id, noted_at DESC NULLS LAST, notice_id DESC"""
