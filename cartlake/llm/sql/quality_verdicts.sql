WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
         [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), sampled AS (
  SELECT doc_id, bool_or(toxic <> 0) AS toxic FROM labels
  WHERE doc_id IS NOT NULL AND toxic IS NOT NULL
  GROUP BY doc_id ORDER BY md5(doc_id::VARCHAR) LIMIT 20000
), examples AS (
  SELECT list_distinct([lower(w) FOR w IN regexp_extract_all(body, '\pL+')]) AS terms,
         bool_or(toxic) AS toxic
  FROM texts JOIN sampled USING (doc_id) GROUP BY body
), telling AS (
  SELECT term FROM (SELECT unnest(terms) AS term, toxic FROM examples)
  GROUP BY term
  HAVING count_if(toxic) >= 5
     AND count_if(toxic) * (SELECT count(*) FROM examples WHERE NOT toxic)
         >= 30 * (count_if(NOT toxic) + 1) * (SELECT count(*) FROM examples WHERE toxic)
  ORDER BY count_if(toxic) DESC, term LIMIT 2000
), flagged AS (
  SELECT doc_id, count(*) AS n_flagged
  FROM (SELECT doc_id, unnest(regexp_extract_all(body, '\pL+')) AS run FROM texts)
  WHERE lower(run) IN (SELECT term FROM telling)
  GROUP BY doc_id
), numbered AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
  FROM numbered
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
  QUALIFY count(*) OVER ahead = 8
), repeated AS (
  SELECT doc_id, count(DISTINCT place + step) AS n
  FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
       range(8) AS steps(step)
  GROUP BY doc_id
), measured AS (
  SELECT doc_id, len(words) AS n_words,
         length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
         len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
         len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
         coalesce(n, 0) AS n_repeat_words,
         len([1 FOR pair IN list_zip(words, words[2:]) IF pair[1] = pair[2]]) AS n_stutters,
         length(regexp_replace(body, '\PL', '', 'g')) AS n_letters,
         len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
         len([1 FOR w IN regexp_extract_all(body, '\pL+') IF regexp_full_match(w,
           '(?i)(asshole|bastard|bitch|clown|cretin|disgusting|dumb|dumbass|filth|fool|garbage|'
           || 'idiot|imbecile|jerk|loser|moron|pathetic|scum|scumbag|stupid|trash|vermin|'
           || 'worthless|abruti|connard|crétin|débile|dégoûtant|imbécile|minable|ordure|pathétique|'
           || 'salaud|stupide|abschaum|arschloch|blöd|dumm|dummkopf|ekelhaft|erbärmlich|trottel|'
           || 'versager|wertlos|widerlich|asqueroso|basura|cabrón|escoria|estúpido|gilipollas|'
           || 'idiota|imbécil|inútil|patético|tonto)s?')]) AS n_insults
  FROM texts LEFT JOIN repeated USING (doc_id)
), ledger AS (
  SELECT *,
         (n_words < 20)::BIGINT
         + 2 * (100 * n_repeat_words > 30 * n_words)::INT
         + 4 * (100 * n_symbols > 10 * n_words)::INT
         + 8 * (n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines)::INT
         + 16 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::INT
         + 32 * (100 * n_letters < 50 * word_chars)::INT
         + 64 * (100 * n_capitals > 50 * n_letters)::INT
         + 128 * (100 * n_stutters > 20 * n_words)::INT
         + 256 * (n_insults >= 2 AND 100 * n_insults > n_words)::INT
         + 512 * coalesce(n_flagged >= 2 AND 100 * n_flagged > n_words, false)::INT AS failed_rules
  FROM measured LEFT JOIN flagged USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_rules & 3 <> 0 AS base_failed, failed_rules = 0 AS kept, failed_rules,
       4 AS policy_version
FROM ledger
