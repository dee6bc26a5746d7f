-- uses: touches_before_conversion
WITH n AS (
    SELECT conversion_session_id, count(*) AS n FROM touches_before_conversion GROUP BY 1
)
SELECT touch_channel AS channel, sum(1.0 / n.n) AS credit, count(*) AS touches,
       count(DISTINCT t.conversion_session_id) AS conversions_touched
FROM touches_before_conversion t JOIN n USING (conversion_session_id)
GROUP BY touch_channel
