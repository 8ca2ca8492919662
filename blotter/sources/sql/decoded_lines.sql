-- Delivered lines as text. A blob prints its odd bytes as \xNN; from 0x80 to 0x9F code page 1252 differs from Latin-1.
SELECT file_path, line_no,
       array_to_string(list_transform(
           regexp_extract_all(line_bytes::VARCHAR, '\\x[0-9A-F]{2}|[^\\]+'),
           lambda piece: CASE
               WHEN piece[1] <> '\' THEN piece
               WHEN ('0' || piece[2:])::INT BETWEEN 128 AND 159
                   THEN substr('€�‚ƒ„…†‡ˆ‰Š‹Œ�Ž��‘’“”•–—˜™š›œ�žŸ', ('0' || piece[2:])::INT - 127, 1)
               ELSE chr(('0' || piece[2:])::INT)
           END), '') AS line
FROM feed_lines
