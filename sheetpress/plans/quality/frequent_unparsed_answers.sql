SELECT answer, count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total
FROM answers
WHERE unparsed
GROUP BY answer
QUALIFY occurrences * 200 >= total
