-- Per subscribed company, the chat of its last subscribed directory row.
SELECT "CompanyName", arg_max("ChatId", row_no) AS "ChatId", max(row_no) AS row_no
FROM recipients WHERE in_bot = 1 GROUP BY "CompanyName"
