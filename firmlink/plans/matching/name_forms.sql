-- Each staged name of either source with its words and its core name.
SELECT
    name_normalized,
    bool_or(side = 'register') AS is_register,
    bool_or(side = 'web') AS is_web,
    regexp_extract_all(name_normalized, '[\pL\p{Nd}]+') AS words,
    trim(regexp_replace(
        regexp_replace(' ' || coalesce(array_to_string(words, ' '), '') || ' ', '^ the trustee for ', ' '),
        '( (pty|proprietary|ltd|limited|inc|incorporated|co))+ $',
        ''
    )) AS core_name
FROM (
    SELECT name_normalized, 'register' AS side FROM register_survivors
    UNION SELECT name_normalized, 'web' FROM web_survivors
)
GROUP BY name_normalized
