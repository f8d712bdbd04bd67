SELECT topic, decode("key") AS "key", count(*) AS copies,
       count(DISTINCT struct_pack(v := "value")) AS distinct_values,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM messages WHERE "key" IS NOT NULL
GROUP BY topic, "key" HAVING count(*) >= 2
