SELECT held.version_no, word, loaded_version_no
FROM (
    SELECT saved.version_no, arg_max(loaded.version_no, turn) AS loaded_version_no
    FROM banned_lists saved JOIN list_versions loaded
        ON (loaded.saved_at, loaded.version_no) <= (saved.saved_at, saved.version_no)
    GROUP BY saved.version_no
) held JOIN list_words ON list_words.version_no = loaded_version_no
