SELECT DISTINCT label,
       translate(label, 'àáâäåãèéêëẽìíîïĩòóôöøõùúûüũçÿñ', 'aaaaaaeeeeeiiiiioooooouuuuucyn') AS folded
FROM h WHERE label IS NOT NULL
