"""DuckDB reference queries for the pair matching jobs."""

from twinsift.entities import CUSTOMERS, LOCATIONS, PROVIDERS
from twinsift.plans.fragments_sql import (
    best_matches,
    matches,
    matches_from_token_counts,
    normalize_text_sql,
    texts,
    token_counts,
    tokens,
)

SIMILAR_PROVIDER_PAIRS = f"""
    SELECT a AS left_id, b AS right_id, score AS search_score FROM {matches(PROVIDERS)} WHERE a < b"""

BEST_CUSTOMER_MATCHES = f"""
    SELECT customer_id, first(b ORDER BY score DESC, b) AS best_match_id, max(score) AS best_score,
           count(b) AS match_count
    FROM customer_profiles LEFT JOIN {matches(CUSTOMERS, 0.90)} ON a = customer_id GROUP BY customer_id"""

MUTUAL_BEST_PAIRS = f"""
    WITH links AS MATERIALIZED {matches(PROVIDERS, 0.90)}, best AS {best_matches("links")}
    SELECT x.a AS left_id, x.b AS right_id, x.score AS search_score,
           greatest((SELECT max(score) FROM links WHERE a = x.a AND b <> x.b),
                    (SELECT max(score) FROM links WHERE a = x.b AND b <> x.a)) AS runner_up_score
    FROM best x JOIN best y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b"""

RARE_TOKEN_PAIRS = f"""
    WITH rarity AS (
        SELECT id, token, n * ln((SELECT count(*) FROM providers) / count(*) OVER (PARTITION BY token)) AS n
        FROM {token_counts(texts(PROVIDERS))}),
    weights AS (SELECT *, sum(n * n) OVER (PARTITION BY id) AS squares FROM rarity WHERE n > 0)
    SELECT a AS left_id, b AS right_id, score AS weighted_score FROM {matches_from_token_counts("weights", 0.85)} WHERE a < b"""

# DuckDB computes edit distance on bytes, so each pair's code points are first mapped to single bytes.
MISSPELLED_NAME_PAIRS = f"""
    WITH names AS (
        SELECT customer_id, date_of_birth,
               split(concat({normalize_text_sql("first_name")}, {normalize_text_sql("last_name")}), '') AS letters
        FROM customer_profiles WHERE len(letters) >= 5),
    pairs AS (
        SELECT x.customer_id AS left_id, y.customer_id AS right_id, date_of_birth, x.letters AS one, y.letters AS other,
               list_distinct(x.letters || y.letters) AS alphabet
        FROM names x JOIN names y USING (date_of_birth)
        WHERE x.customer_id < y.customer_id AND abs(len(x.letters) - len(y.letters)) <= 2 AND x.letters <> y.letters)
    SELECT left_id, right_id, date_of_birth,
           levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
                       array_to_string([chr(list_position(alphabet, c)) FOR c IN other], ''))::INTEGER AS edit_distance
    FROM pairs WHERE edit_distance <= 2"""

FUZZY_ADDRESS_PAIRS = f"""
    WITH spellings AS (
        SELECT array_to_string({tokens("concat_ws(',', address_line_1, address_line_2, city, postal_code)")}, ' ')
                   AS text,
               min(address_id) AS id
        FROM customer_addresses GROUP BY ALL),
    pieces AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY id) AS size
        FROM (SELECT DISTINCT id, unnest([substr(text, i, 3) FOR i IN range(1, length(text) - 1)]) AS piece
              FROM spellings))
    SELECT x.id AS left_id, y.id AS right_id, round(count(*) / (x.size + y.size - count(*)), 9) AS similarity
    FROM pieces x JOIN pieces y USING (piece)
    WHERE x.id < y.id AND least(x.size, y.size) >= 0.8 * greatest(x.size, y.size)
    GROUP BY x.id, y.id, x.size, y.size HAVING similarity >= 0.8"""

PROVIDER_EVIDENCE_PAIRS = f"""
    WITH numbers AS (
        SELECT * FROM (
            SELECT DISTINCT provider_id, {normalize_text_sql("identifier_type")} AS kind, {normalize_text_sql("identifier_value")} AS number
            FROM provider_identifiers SEMI JOIN providers USING (provider_id))
        QUALIFY count(*) OVER (PARTITION BY kind, number) <= 20),
    places AS (
        SELECT DISTINCT provider_id, {normalize_text_sql("address_line_1")} AS street, {normalize_text_sql("postal_code")} AS code
        FROM provider_locations),
    pairs AS (
        SELECT x.provider_id AS left_id, y.provider_id AS right_id, count(*) AS shared_identifiers
        FROM numbers x JOIN numbers y USING (kind, number) WHERE x.provider_id < y.provider_id GROUP BY ALL)
    SELECT pairs.*,
           (SELECT count(*) FROM places x JOIN places y USING (street, code)
            WHERE x.provider_id = left_id AND y.provider_id = right_id) AS shared_places,
           l.date_of_birth = r.date_of_birth AS same_birth_date
    FROM pairs JOIN providers l ON l.provider_id = left_id JOIN providers r ON r.provider_id = right_id"""

CROSS_OWNER_MATCHES = f"""
    SELECT x.address_location_id, x.provider_id,
           count(*) FILTER (x.provider_id = y.provider_id) AS same_owner_matches,
           count(*) - same_owner_matches AS other_owner_matches,
           count(DISTINCT y.provider_id) FILTER (x.provider_id IS DISTINCT FROM y.provider_id) AS other_owners
    FROM {matches(LOCATIONS)}
    JOIN provider_locations x ON x.address_location_id = a
    JOIN provider_locations y ON y.address_location_id = b
    GROUP BY x.address_location_id, x.provider_id"""
