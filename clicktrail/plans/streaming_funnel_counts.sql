-- uses: funnel_counts_per_session
SELECT * FROM funnel_counts_per_session
