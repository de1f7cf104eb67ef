-- The listings with sound statistics, each once.
SELECT DISTINCT *
FROM listings
WHERE isfinite(damage) AND isfinite(rof) AND isfinite(cpu) AND isfinite(dps) AND damage > 0 AND rof > 0
