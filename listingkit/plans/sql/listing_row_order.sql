-- Display order of the listing sheet per snapshot.
SELECT snapshot_id, seq,
       row_number() OVER (PARTITION BY snapshot_id
                          ORDER BY mark_model NULLS LAST, complectation NULLS LAST, modification NULLS LAST,
                                   year NULLS LAST, position_actual NULLS LAST, position_total NULLS LAST) AS row_no
FROM listing_clean
