-- Fine report rows of a range as the ledger stores them (missing text as '0'),
-- for the dates of the range that the stored ledger does not hold.
WITH report AS ({report}),
stored AS ({stored})
SELECT coalesce("Date", '0') AS "Date", coalesce("Country", '0') AS "Country", coalesce("City", '0') AS "City",
       coalesce("Vendor", '0') AS "Vendor", coalesce("Company", '0') AS "Company", coalesce("INN", '0') AS "INN",
       coalesce("Currency", '0') AS "Currency", coalesce("Comment", '0') AS "Comment",
       "Transactions", "Users", "Fine", "GMV", "Compensation"
FROM report
WHERE "Date" NOT IN (SELECT "Date" FROM stored)
