-- uses: sessions_fact
SELECT * FROM sessions_fact
