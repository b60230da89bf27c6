SELECT DISTINCT label,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         translate(lower(label), 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn'),
         '[ \t\n\r\f]+', '-', 'g'), '&', '-e-', 'g'), '[^0-9A-Za-z_-]+', '', 'g'), '--+', '-', 'g'),
         '^-+|-+$', '', 'g') AS slug
FROM h WHERE is_search AND label IS NOT NULL
