WITH split AS (SELECT regexp_extract_all(lower(review), '[a-z''-]+') AS words FROM ride_reviews)
SELECT words[place] || ' ' || words[place + 1] AS bigram, count(*) AS occurrences
FROM (SELECT words, unnest(range(1, len(words))) AS place FROM split)
GROUP BY bigram
