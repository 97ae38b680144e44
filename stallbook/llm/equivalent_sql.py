"""Plain DuckDB SQL for the corpus jobs whose whole result it can state. The tests compare the two."""

ARCHIVED_PAGES = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest
    from pages
), referring as (
    select *, if(payload_bytes >= 100, nullif(min(page_id) over (partition by payload_digest), page_id), null) as first
    from payloads
)
select page_id, payload_bytes, payload_digest, if(first is null, 'response', 'revisit') as record_type,
    first as refers_to
from referring
"""

BEST_MATCHES = """
with vectors as (
    select vec_id, [floor(64 * x::double) for x in embedding] as vector
    from embeddings
    where len(embedding) = len([x for x in embedding if isfinite(x)])
), scores as (
    select query.vec_id as query_id, other.vec_id, list_inner_product(query.vector, other.vector)::bigint as score
    from vectors query join vectors other on query.vec_id != other.vec_id
    where query.vec_id % 20 = 0
)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int as rank, vec_id, score
from scores
qualify rank <= 20
"""
