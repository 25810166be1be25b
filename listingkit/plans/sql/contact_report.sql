-- The selection's ads with the contact value held for their link.
SELECT h.*, c.phone, c.status
FROM listing_history_scan h LEFT JOIN latest_contact c USING (link)
