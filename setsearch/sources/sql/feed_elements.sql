-- The elements of the used bodies, each with the reason why it cannot be bought, or null.
WITH opened AS (
    SELECT * EXCLUDE (body), unnest(range(1, elements + 1))::INT AS pos, unnest(json_extract(body, '$[*]')) AS e
    FROM ${used_bodies}
), flat AS (
    SELECT fetch_id, market_id, category, taken_at, is_latest, pos,
           (e ->> 'id')::BIGINT AS source_id,
           (e ->> 'type_id') AS type_id,
           (e ->> 'static')::BOOLEAN AS is_static,
           (e ->> '$.attributes."64".real_value')::DOUBLE AS damage,
           (e ->> '$.attributes."204".real_value')::DOUBLE AS rof,
           (e ->> '$.attributes."50".real_value')::DOUBLE AS cpu,
           (e ->> '$.attributes."100004".real_value')::DOUBLE AS dps,
           (e ->> '$.contract.id') AS contract_id,
           (e ->> '$.contract.auction')::BOOLEAN AS auction,
           (e ->> '$.contract.multi_item')::BOOLEAN AS multi_item,
           (e ->> '$.contract.price.isk')::DOUBLE AS isk,
           (e ->> '$.contract.price.plex')::DOUBLE AS plex,
           (e ->> 'price_prediction')::DOUBLE AS guess,
           (e ->> 'price_prediction_date') AS guess_date
    FROM opened
)
SELECT flat.*,
       CASE WHEN source_id IS NULL THEN 'no_id'
            WHEN (type_id = type_code) IS NOT TRUE THEN 'wrong_type'
            WHEN is_static IS NOT FALSE THEN 'static'
            WHEN contract_id IS NULL THEN 'no_contract'
            WHEN auction IS NOT FALSE THEN 'auction'
            WHEN isk IS NULL OR plex IS NULL THEN 'no_price'
            WHEN damage IS NULL OR rof IS NULL OR cpu IS NULL OR dps IS NULL THEN 'no_statistic'
       END AS reason
FROM flat LEFT JOIN categories USING (category)
