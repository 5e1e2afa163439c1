-- Tax id of every vendor document.
SELECT CAST(_id AS VARCHAR) AS vendor_id, ReceiptSystem.Inn AS INN FROM vendor_docs
