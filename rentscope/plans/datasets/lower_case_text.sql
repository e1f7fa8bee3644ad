-- An expression: listing_text in full Unicode lower case. DuckDB's own lacks the rules for dotted I and final sigma.
lower(regexp_replace(replace(listing_text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
