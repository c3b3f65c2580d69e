-- uses: open_items
SELECT * FROM open_items
