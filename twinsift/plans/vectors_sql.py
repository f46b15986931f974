"""DuckDB SQL reference query for exact nearest-neighbour search over dense vectors."""


def exact_neighbours_sql(table: str, key_column: str) -> str:
    return f"""
        WITH usable AS MATERIALIZED (
            SELECT {key_column} AS id, embedding::DOUBLE[] AS vector FROM {table}
            WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
              AND len([x FOR x IN embedding IF x <> 0]) > 0)
        SELECT x.id AS original_id, y.id AS potential_duplicate_id,
               round(list_cosine_similarity(x.vector, y.vector), 9) AS search_score
        FROM usable x, usable y
        QUALIFY row_number() OVER (PARTITION BY x.id ORDER BY search_score DESC, y.id) <= 4 AND x.id <> y.id"""


EXACT_EMBEDDING_NEIGHBOURS = exact_neighbours_sql("embeddings", "vec_id")
