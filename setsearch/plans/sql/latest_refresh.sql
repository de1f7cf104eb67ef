SELECT market_id, category, log_text AS refresh_label, shown_at AS refreshed_at
FROM ${log_times}
QUALIFY seq = max(seq) OVER (PARTITION BY market_id, category)
