WITH s AS (SELECT r.batch_id, r.order_id,
              CASE WHEN r.theme IN ('late_delivery', 'not_received', 'wrong_or_missing_item', 'damaged_or_defective', 'poor_quality', 'seller_or_service', 'positive', 'other') THEN r.theme ELSE 'other' END AS theme,
              CASE WHEN r.sentiment IN ('positive', 'neutral', 'negative') THEN r.sentiment ELSE 'neutral' END AS sentiment,
              substr(COALESCE(r.english_summary, ''), 1, 300) AS english_summary, r.replied_at
       FROM label_replies r
       WHERE EXISTS (SELECT 1 FROM label_requests q WHERE q.batch_id = r.batch_id AND q.order_id = r.order_id))
SELECT * FROM s
