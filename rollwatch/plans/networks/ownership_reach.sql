WITH RECURSIVE stakes AS (
    SELECT owner_id, owned_id FROM ownerships
    QUALIFY row_number() OVER (PARTITION BY owner_id, owned_id ORDER BY filed_on DESC, filing_id DESC) = 1
        AND share_pct > 0
),
reached (provider_id, hops, source_id) USING KEY (provider_id) AS (
    SELECT provider_id, 0, provider_id FROM providers WHERE npi IN (SELECT usable_npi FROM listed)
    UNION ALL
    SELECT owned_id, min(hops) + 1, min(source_id)
    FROM reached JOIN stakes ON owner_id = provider_id
    WHERE owned_id NOT IN (SELECT provider_id FROM recurring.reached)
    GROUP BY owned_id
)
SELECT * FROM reached WHERE hops > 0
