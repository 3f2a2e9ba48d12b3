WITH cut AS (
    SELECT line_id, [trim(cell, E' \t\r\n') FOR cell IN string_split(line_text, ',')] AS cells
    FROM post_stat_lines
    WHERE line_no <> 1
)
SELECT line_id,
       CASE WHEN len(cells) <> 28 THEN 'bad_width'
            WHEN list_bool_and([
                cell = '' OR cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                    AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
                FOR cell IN cells
            ]) THEN 'ok'
            ELSE 'bad_number' END AS status,
       CASE WHEN status = 'ok' THEN [try_cast(cell AS DOUBLE) FOR cell IN cells] END AS measures
FROM cut
