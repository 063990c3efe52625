WITH turns AS (
    SELECT *, coalesce(lag(role = 'assistant' AND contains(text, 'Shall I proceed?')) OVER so_far, false) AS prompted,
        max(turn) FILTER (NOT is_confirmation) OVER so_far AS asked
    FROM chat_messages LEFT JOIN ${chat_message_kinds} USING (session_id, turn)
    WINDOW so_far AS (PARTITION BY session_id ORDER BY turn)
)
SELECT t.session_id, t.turn, prompted, request.turn AS request_turn,
    if(request.turn IS NULL, NULL, coalesce(request.text, '')) AS request_text
FROM turns t LEFT JOIN chat_messages request ON request.session_id = t.session_id
    AND request.turn = if(prompted, asked, NULL)
WHERE is_confirmation
