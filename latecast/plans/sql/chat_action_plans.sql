WITH asked AS (
    SELECT session_id, turn, lower(coalesce(text, '')) AS m,
        regexp_matches(m, 'full pipeline|run all|full analysis|dashboard') AS everything,
        everything OR regexp_matches(m,
            'sla|on.?time|adherence|meet.*target|kpi|delivery performance|performance review') AS service,
        service OR regexp_matches(m, 'predict|delay|late|metric|how.*deliver|missed|overdue|backlog|behind schedule')
            AS p,
        service OR regexp_matches(m,
            'diagnos|pattern|root cause|why delays|compare historical|trend|breakdown|analysis|insight|driver|factor')
            AS d,
        everything OR regexp_matches(m, 'simulat|what.if|weather change|scenario|hypothetical|if we') AS s,
        service OR regexp_matches(m,
            'recommend|optimiz|improve|reduce delays|action|suggestion|fix|mitigat|resolve|what should') AS r,
        everything OR regexp_matches(m,
            'email|alert|notify customers|customer communication|send.*message|inform customer|outreach') AS e,
        ['predict', 'diagnose', 'simulate', 'recommend', 'email'] AS steps
    FROM chat_messages WHERE role = 'user'
)
SELECT session_id, turn, list_where(steps, [p, d, s, r, e]) AS requested,
    list_where(steps, [p OR d OR s OR r OR e, d OR r, s, r, e]) AS planned
FROM asked
