SELECT session_id, turn,
    regexp_full_match(message,
        '(yes|y|go|go ahead|proceed|sure|ok|okay|confirm|do it|run it|let''s go|lets go|yep|yup)[.! \t\r\n]*')
        AS is_confirmation,
    regexp_full_match(message,
        '(hi|hello|hey|thanks|thank you|ok|okay|bye|good morning|good evening|how are you|what can you do|help'
        || '|who are you)[.!? \t\r\n]*') AS is_greeting,
    regexp_matches(message, '\?$|^(what|which|why|how|when|where|who|whose|is|are|was|were|do|does|did|can|could|will|would|should|shall'
        || '|tell me|show me|explain|describe|summarize|compare)($|[^\pL\pN_])') AS is_question
FROM (SELECT *, ${fold:coalesce(text, '')} AS message FROM chat_messages WHERE role = 'user')
