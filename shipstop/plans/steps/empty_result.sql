SELECT * FROM conflicts WHERE false
