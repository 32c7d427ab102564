SELECT query_id, query_ts, business_unit, question_text, feedback_rating
FROM logged_requests JOIN analyst_units USING (business_unit)
