-- The replies that hold a JSON object, which is in the column doc.
-- uses: parse_model_replies
SELECT reply_id, task, subject, received_at, payload::JSON AS doc
FROM parse_model_replies
JOIN model_replies USING (reply_id, task, subject)
WHERE outcome = 'ok'
