-- One pool per row of takings with usable sales.
SELECT * EXCLUDE (loaded_at) FROM {{staged_tips}}
