-- The lines of the refresh log, each with the time that it shows if it is readable.
SELECT *,
       CASE WHEN regexp_full_match(log_text, '\[\d\d\.\d\d\.\d\d\] Time - ([01]\d|2[0-3])_[0-5]\d_[0-5]\d')
            THEN try_strptime(log_text[1:7] || '20' || log_text[8:], '[%d.%m.%Y] Time - %H_%M_%S')
       END AS shown_at
FROM refresh_log
