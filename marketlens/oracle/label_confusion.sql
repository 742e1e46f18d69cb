WITH s AS (SELECT r.batch_id, r.order_id,
              CASE WHEN r.theme IN ('late_delivery', 'not_received', 'wrong_or_missing_item', 'damaged_or_defective', 'poor_quality', 'seller_or_service', 'positive', 'other') THEN r.theme ELSE 'other' END AS theme,
              CASE WHEN r.sentiment IN ('positive', 'neutral', 'negative') THEN r.sentiment ELSE 'neutral' END AS sentiment,
              substr(COALESCE(r.english_summary, ''), 1, 300) AS english_summary, r.replied_at
       FROM label_replies r
       WHERE EXISTS (SELECT 1 FROM label_requests q WHERE q.batch_id = r.batch_id AND q.order_id = r.order_id)),
l AS (SELECT order_id, arg_min(theme, (replied_at, batch_id, theme)) AS theme,
             arg_min(sentiment, (replied_at, batch_id, theme)) AS sentiment,
             arg_min(english_summary, (replied_at, batch_id, theme)) AS english_summary,
             MIN(replied_at) AS labelled_at
      FROM s GROUP BY 1),
h AS (SELECT order_id, trim(human_theme, ' ') AS human_theme FROM hand_labels
      WHERE human_theme IS NOT NULL AND trim(human_theme, ' ') <> ''),
j AS (SELECT h.human_theme, l.theme AS service_theme FROM h JOIN l USING (order_id)),
g AS (SELECT human_theme, service_theme, COUNT(*) AS reviews FROM j GROUP BY 1, 2)
SELECT human_theme, service_theme, reviews, SUM(reviews) OVER () AS compared,
       COALESCE(SUM(reviews) FILTER (WHERE human_theme = service_theme) OVER (), 0) AS correct,
       CAST(ROUND(CAST(100.0 * COALESCE(SUM(reviews) FILTER (WHERE human_theme = service_theme) OVER (), 0) AS DECIMAL(38, 10))
                  / NULLIF(SUM(reviews) OVER (), 0), 1) AS DOUBLE) AS accuracy_pct
FROM g
