WITH cues(place, label, cue) AS (
    VALUES (1, 'stormy weather', 'storm*|severe|extreme|cyclone*|thunder*'), (2, 'rainy weather', 'rain*|monsoon*'),
        (3, 'foggy weather', 'fog*|mist*'), (4, 'hot weather', 'heat*|hot'), (5, 'cold weather', 'cold|winter'),
        (6, 'clear weather', '(clear|normal|good) weather'), (7, 'central region', 'central'),
            (8, 'east region', 'east'),
        (9, 'north region', 'north'), (10, 'south region', 'south'), (11, 'west region', 'west'),
            (12, 'express mode', 'express'),
        (13, 'same day mode', 'same.?day'), (14, 'two day mode', 'two.?day'),
            (15, 'standard mode', 'standard (mode|delivery)'),
        (16, 'ev bike', 'ev bike'), (17, 'ev van', 'ev van'), (18, 'bike', 'bike'), (19, 'scooter', 'scooter'),
            (20, 'truck', 'truck')
), texts AS (SELECT DISTINCT lower(text) AS message FROM chat_messages WHERE role = 'user'),
found AS (
    SELECT message, list(label ORDER BY place) AS labels
    FROM texts JOIN cues ON regexp_matches(
        regexp_replace(message, '[^\PL[:ascii:]]|[^\PN[:ascii:]]', '_', 'g'),
            '\b(' || replace(replace(cue, '*', '\w*'), ' ', '[ \t\r\n]+') || ')\b')
    GROUP BY message
)
SELECT session_id, turn, list_filter(labels, lambda label: label != 'bike' OR NOT list_contains(labels, 'ev bike'))
    AS conditions
FROM chat_messages JOIN found ON lower(text) = message WHERE role = 'user'
