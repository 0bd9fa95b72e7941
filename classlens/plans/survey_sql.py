"""Reference SQL (DuckDB dialect) stating what the survey report jobs return.

Each constant computes the same rows as the job of the same name in
``classlens.plans.survey_reports`` with its default parameters, over views
named after the input tables. Regular expressions use RE2, which has no
look-behind, so whole-word tests look at the neighbouring characters instead.
"""

from __future__ import annotations

from classlens.functions import text
from classlens.functions.lookups import STOP_WORDS
from classlens.plans.inputs import REPORT_ZONE, SURVEY_END, SURVEY_START

_WS = text.WHITESPACE_CLASS
_DIGITS_FROM = text.DECIMAL_DIGITS
_DIGITS_TO = text.ASCII_EQUIVALENTS
_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)

_SEARCH = f"""
SELECT a.answer_id, a.school_code, s.school_name, a.survey_ts, a.question_id, a.answer
FROM survey_answers a JOIN schools s ON a.school_code = s.school_code
WHERE s.zone_code = '{REPORT_ZONE}'
  AND a.survey_ts >= TIMESTAMP '{SURVEY_START}' AND a.survey_ts <= TIMESTAMP '{SURVEY_END}'
"""

# The survey page's fetch: known-school answers of the East zone in the survey season.
SURVEY_SEARCH = _SEARCH

# First and last submission time and their days.
SURVEY_TIME_RANGE = """
SELECT min(survey_ts) AS min_ts, max(survey_ts) AS max_ts,
       CAST(min(survey_ts) AS DATE) AS min_date, CAST(max(survey_ts) AS DATE) AS max_date
FROM survey_answers
"""

# Answers from midnight of the first day to midnight starting the last day.
ANSWERS_IN_SEASON = f"""
SELECT * FROM survey_answers
WHERE survey_ts >= TIMESTAMP '{SURVEY_START}' AND survey_ts <= TIMESTAMP '{SURVEY_END}'
"""

# Subject and confidence answers of known East-zone schools, any time.
SUBJECT_AND_CONFIDENCE_ANSWERS = f"""
SELECT a.answer_id, a.school_code, s.school_name, a.survey_ts, a.question_id, a.answer
FROM survey_answers a JOIN schools s ON a.school_code = s.school_code
WHERE s.zone_code = '{REPORT_ZONE}' AND a.question_id IN ('Q1', 'Q7')
"""

# Time-saved answers of the search.
TIME_SAVED_ANSWERS = f"""
SELECT answer_id, school_name, survey_ts, answer AS time_saved_answer
FROM ({_SEARCH}) WHERE question_id = 'Q4'
"""

_PAIRS = f"""
SELECT s.answer_id AS subject_answer_id, c.answer_id AS confidence_answer_id, s.school_name, s.survey_ts,
       s.answer AS subject, c.answer AS confidence
FROM ({_SEARCH}) s JOIN ({_SEARCH}) c ON s.school_name = c.school_name AND s.survey_ts = c.survey_ts
WHERE s.question_id = 'Q1' AND c.question_id = 'Q7'
"""

# Every subject/confidence pair with equal school name and time.
ANSWER_PAIRS = _PAIRS

_RATING = (
    "'^[ \\t\\n\\v\\f\\r]*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \\t\\n\\v\\f\\r]*$'"
)

_NUMERIC = f"""
SELECT subject_answer_id, confidence_answer_id, school_name, survey_ts, subject,
       TRY_CAST(nullif(regexp_extract(confidence, {_RATING}, 1), '') AS DOUBLE) AS confidence
FROM ({_PAIRS})
"""

# Pairs with a finite numeric rating.
NUMERIC_PAIRS = f"SELECT * FROM ({_NUMERIC}) WHERE confidence IS NOT NULL AND isfinite(confidence)"

_GROUP = """CASE subject
    WHEN 'English' THEN 'Lang' WHEN 'Chinese' THEN 'Lang' WHEN 'Malay' THEN 'Lang' WHEN 'Tamil' THEN 'Lang'
    WHEN 'Mathematics' THEN 'Math' WHEN 'Science' THEN 'Sci' WHEN 'Social Studies' THEN 'Social Sci'
    WHEN 'Music' THEN 'Arts' WHEN 'Art' THEN 'Arts' WHEN 'Physical Education' THEN 'PE'
    WHEN 'Design & Technology' THEN 'Tech' WHEN 'ICT' THEN 'Tech' END"""

_GROUPED = f"""
SELECT subject_answer_id, confidence_answer_id, school_name, survey_ts, subject, {_GROUP} AS subject_group, confidence
FROM ({NUMERIC_PAIRS})
"""

# Numerically rated pairs with a mapped subject group.
GROUPED_PAIRS = f"SELECT * FROM ({_GROUPED}) WHERE subject_group IS NOT NULL"

_FIRST15 = f"""
SELECT * FROM ({GROUPED_PAIRS})
WHERE school_name IN (SELECT DISTINCT school_name FROM ({GROUPED_PAIRS}) WHERE school_name IS NOT NULL
                      ORDER BY school_name LIMIT 15)
"""

# Rated, grouped pairs of the first fifteen school names.
FIRST_FIFTEEN_SCHOOLS = _FIRST15

# Mean confidence per school and subject group for the first fifteen names.
CONFIDENCE_MATRIX = f"""
SELECT school_name AS school,
       avg(confidence) FILTER (WHERE subject_group = 'Lang') AS lang,
       avg(confidence) FILTER (WHERE subject_group = 'Math') AS math,
       avg(confidence) FILTER (WHERE subject_group = 'Sci') AS sci,
       avg(confidence) FILTER (WHERE subject_group = 'Social Sci') AS social_sci,
       avg(confidence) FILTER (WHERE subject_group = 'Arts') AS arts,
       avg(confidence) FILTER (WHERE subject_group = 'PE') AS pe,
       avg(confidence) FILTER (WHERE subject_group = 'Tech') AS tech
FROM ({_FIRST15}) GROUP BY school_name
"""

# Mean confidence per school and subject group, every school and time.
CONFIDENCE_PER_SCHOOL_SUBJECT = f"""
WITH k AS (
  SELECT a.answer_id, s.school_name, a.survey_ts, a.question_id, a.answer
  FROM survey_answers a JOIN schools s ON a.school_code = s.school_code
),
p AS (
  SELECT x.school_name, x.answer AS subject,
         TRY_CAST(nullif(regexp_extract(y.answer, {_RATING}, 1), '') AS DOUBLE) AS confidence
  FROM k x JOIN k y ON x.school_name = y.school_name AND x.survey_ts = y.survey_ts
  WHERE x.question_id = 'Q1' AND y.question_id = 'Q7'
)
SELECT school_name, {_GROUP} AS subject_group, CAST(count(*) AS BIGINT) AS pairs, avg(confidence) AS mean_confidence
FROM p WHERE confidence IS NOT NULL AND isfinite(confidence) AND {_GROUP} IS NOT NULL
GROUP BY 1, 2
"""

# Answers with a null or unknown school code, per code.
ORPHAN_ANSWERS = """
SELECT school_code, CAST(count(*) AS BIGINT) AS answers, CAST(count(DISTINCT response_id) AS BIGINT) AS forms,
       min(survey_ts) AS first_ts, max(survey_ts) AS last_ts
FROM survey_answers a
WHERE school_code IS NULL OR NOT EXISTS (SELECT 1 FROM schools s WHERE s.school_code = a.school_code)
GROUP BY school_code
"""

def _lenient(column: str = "answer") -> str:
    """SQL for the first run of decimal digits in ``column`` as a number, else 0."""
    return (
        f"coalesce(TRY_CAST(translate(nullif(regexp_extract({column}, '(\\p{{Nd}}+)', 1), ''), "
        f"'{_DIGITS_FROM}', '{_DIGITS_TO}') AS DOUBLE), 0.0)"
    )

_Q4 = f"SELECT * FROM ({_SEARCH}) WHERE question_id = 'Q4'"

# Time-saved answers with leniently read minutes.
LENIENT_MINUTES = f"SELECT answer_id, school_name, survey_ts, answer, {_lenient()} AS time_saved_minutes FROM ({_Q4})"

# Mean leniently read minutes for the first fifteen school names.
AVG_TIME_SAVED_FIRST_FIFTEEN = f"""
SELECT school_name AS school, avg(time_saved_minutes) AS average_time_saved_minutes
FROM ({LENIENT_MINUTES}) WHERE school_name IS NOT NULL
GROUP BY school_name ORDER BY school_name LIMIT 15
"""

_TOKEN = f"regexp_extract(answer, '^[{_WS}]*([+-]?\\p{{Nd}}+(?:_\\p{{Nd}}+)*)(?:[{_WS}]|$)', 1)"
_STRICT_VALUE = (
    f"TRY_CAST(translate(replace({_TOKEN}, '_', ''), '{_DIGITS_FROM}', '{_DIGITS_TO}') AS BIGINT)"
)

# Time-saved answers that plainly state minutes, with the stated number.
STRICT_MINUTES = f"""
SELECT * FROM (
  SELECT answer_id, school_name, survey_ts, answer,
         CASE WHEN contains(lower(answer), 'min') AND {_TOKEN} <> '' THEN {_STRICT_VALUE} END AS time_minutes
  FROM ({_Q4})
) WHERE time_minutes IS NOT NULL
"""

_TAGGED = f"""
SELECT answer_id, school_name, survey_ts, time_minutes,
       CASE WHEN epoch_us(survey_ts) <= quantile_cont(epoch_us(survey_ts), 0.5) OVER (PARTITION BY school_name)
            THEN 'before' ELSE 'after' END AS tag
FROM ({STRICT_MINUTES})
"""

# Strictly read answers tagged against their school's median time.
MEDIAN_SPLIT = _TAGGED

# Mean minutes before and after each school's median time.
BEFORE_AFTER_MINUTES = f"""
SELECT * FROM (
  SELECT school_name AS school,
         avg(CAST(time_minutes AS DOUBLE)) FILTER (WHERE tag = 'before') AS time_before,
         avg(CAST(time_minutes AS DOUBLE)) FILTER (WHERE tag = 'after') AS time_after
  FROM ({_TAGGED}) GROUP BY school_name
) WHERE time_before IS NOT NULL AND time_after IS NOT NULL
"""

# Answer count and mean lenient minutes per zone, every time-saved answer of a known school.
TIME_SAVED_PER_ZONE = f"""
SELECT s.zone_code, CAST(count(*) AS BIGINT) AS answers, avg({_lenient()}) AS mean_minutes
FROM survey_answers a JOIN schools s ON a.school_code = s.school_code
WHERE a.question_id = 'Q4'
GROUP BY s.zone_code
"""


def _tokens(source: str, extra: str = "") -> str:
    return f"""
WITH a AS (
  SELECT answer_id{extra}, list_filter(
           regexp_split_to_array(lower(regexp_replace(answer, '[^a-zA-Z0-9{_WS}]', '', 'g')), '[{_WS}]+'),
           lambda x: x <> '') AS words
  FROM ({source}) WHERE answer IS NOT NULL AND question_id = 'Q8'
)
SELECT answer_id, CAST(unnest(range(1, len(words) + 1)) AS INTEGER) AS position, unnest(words) AS word{extra}
FROM a
"""


# Cleaned words of the search's challenge answers.
FEEDBACK_TOKENS = _tokens(_SEARCH)

# Cleaned words without stop words.
CONTENT_WORDS = f"SELECT * FROM ({FEEDBACK_TOKENS}) WHERE word NOT IN ({_STOP_LIST})"

# Occurrences of each non-stop word.
WORD_FREQUENCIES = f"SELECT word, CAST(count(*) AS BIGINT) AS frequency FROM ({CONTENT_WORDS}) GROUP BY word"

# The twenty most frequent words.
TOP_TWENTY_WORDS = f"""
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, word) AS INTEGER) AS rank, word, frequency
FROM ({WORD_FREQUENCIES}) ORDER BY frequency DESC, word LIMIT 20
"""

_TOP5 = f"SELECT word, frequency FROM ({TOP_TWENTY_WORDS}) WHERE rank <= 5"

_MATCHES = f"""
SELECT w.word, w.frequency, q.answer_id, q.answer
FROM ({_TOP5}) w JOIN ({_SEARCH}) q
  ON regexp_matches(q.answer, '(?i)(^|[^\\p{{L}}\\p{{N}}_])' || w.word || '($|[^\\p{{L}}\\p{{N}}_])')
WHERE q.question_id = 'Q8' AND q.answer IS NOT NULL
"""

# Challenge answers holding one of the five top words as a whole word.
KEYWORD_MATCHES = f"SELECT word, answer_id, answer FROM ({_MATCHES})"

_EXCERPT = """array_to_string(list_transform(
    regexp_extract_all(answer, '[\\p{L}\\p{N}_]+|[^\\p{L}\\p{N}_]+'),
    lambda p: CASE WHEN lower(p) = word THEN '**' || p || '**' ELSE p END), '')"""

# Matched answers with the word in bold.
HIGHLIGHTED_MATCHES = f"SELECT word, answer_id, {_EXCERPT} AS excerpt FROM ({_MATCHES})"

# Up to ten excerpts per top-five word, smallest answer ids first.
FEEDBACK_EXCERPTS = f"""
SELECT word, frequency, position, answer_id, excerpt FROM (
  SELECT word, frequency, answer_id, {_EXCERPT} AS excerpt,
         CAST(row_number() OVER (PARTITION BY word ORDER BY answer_id) AS INTEGER) AS position
  FROM ({_MATCHES})
) WHERE position <= 10
"""

_KNOWN_Q8 = """
SELECT a.answer_id, a.answer, a.question_id, s.zone_code
FROM survey_answers a JOIN schools s ON a.school_code = s.school_code
"""

# Non-stop word counts per zone over every challenge answer of a known school.
WORD_FREQUENCIES_PER_ZONE = f"""
SELECT zone_code, word, CAST(count(*) AS BIGINT) AS frequency
FROM ({_tokens(_KNOWN_Q8, ", zone_code")}) WHERE word NOT IN ({_STOP_LIST})
GROUP BY zone_code, word
"""

# Every delivered answer row, as loaded.
ALL_ANSWERS = "SELECT * FROM survey_answers"

# Forms submitted more than once with equal school, time and answers.
DUPLICATE_FORMS = """
WITH forms AS (
  SELECT response_id, max(school_code) AS school_code, max(survey_ts) AS survey_ts,
         list_sort(list(struct_pack(q := question_id, a := answer))) AS signature
  FROM survey_answers GROUP BY response_id
)
SELECT school_code, survey_ts, CAST(count(*) AS BIGINT) AS forms,
       min(response_id) AS first_response_id, max(response_id) AS last_response_id
FROM forms GROUP BY school_code, survey_ts, signature HAVING count(*) > 1
"""

# Responding schools, forms, answers, mean confidence and mean lenient minutes per zone.
ZONE_SURVEY_SUMMARY = f"""
SELECT s.zone_code, CAST(count(DISTINCT a.school_code) AS BIGINT) AS schools,
       CAST(count(DISTINCT a.response_id) AS BIGINT) AS forms, CAST(count(*) AS BIGINT) AS answers,
       avg(CASE WHEN a.question_id = 'Q7' AND isfinite(TRY_CAST(nullif(regexp_extract(a.answer, {_RATING}, 1), '') AS DOUBLE))
                THEN TRY_CAST(nullif(regexp_extract(a.answer, {_RATING}, 1), '') AS DOUBLE) END) AS mean_confidence,
       avg(CASE WHEN a.question_id = 'Q4' THEN {_lenient('a.answer')} END) AS mean_minutes_saved
FROM survey_answers a JOIN schools s ON a.school_code = s.school_code
GROUP BY s.zone_code
"""


def _mean_rating(question: str) -> str:
    value = f"TRY_CAST(nullif(regexp_extract(a.answer, {_RATING}, 1), '') AS DOUBLE)"
    return f"avg({value}) FILTER (a.question_id = '{question}' AND isfinite({value}))"

_MEAN_MINUTES = f"avg({_lenient('a.answer')}) FILTER (a.question_id = 'Q4')"

# Usage and survey results of every school.
SCHOOL_USAGE_OUTCOMES = f"""
SELECT s.school_code, s.school_name, s.zone_code,
       coalesce(u.total_usage, 0) AS total_usage, coalesce(u.unique_users, 0) AS unique_users,
       coalesce(v.forms, 0) AS forms, v.mean_minutes_saved, v.mean_knowledge, v.mean_confidence
FROM schools s
LEFT JOIN (SELECT school_code, count(session_id) AS total_usage, count(DISTINCT teacher_id) AS unique_users
           FROM analysis_sessions GROUP BY school_code) u ON u.school_code = s.school_code
LEFT JOIN (SELECT school_code, count(DISTINCT response_id) AS forms, {_MEAN_MINUTES} AS mean_minutes_saved,
                  {_mean_rating("Q6")} AS mean_knowledge, {_mean_rating("Q7")} AS mean_confidence
           FROM survey_answers a GROUP BY school_code) v ON v.school_code = s.school_code
"""

# Survey results of the forms of each profile.
TEACHER_PROFILE_OUTCOMES = f"""
SELECT p.profile, count(DISTINCT a.response_id) AS forms, {_mean_rating("Q6")} AS mean_knowledge,
       {_mean_rating("Q7")} AS mean_confidence, {_MEAN_MINUTES} AS mean_minutes_saved
FROM (SELECT DISTINCT response_id, answer AS profile FROM survey_answers WHERE question_id = 'Q5' AND answer IS NOT NULL) p
JOIN survey_answers a ON a.response_id = p.response_id
GROUP BY p.profile
"""

# Neighbouring content words that occur together more often than chance explains (log-likelihood ratio above 10.83).
_ALL_TOKENS = _tokens("SELECT * FROM survey_answers")
FEEDBACK_PHRASES = f"""
WITH tokens AS ({_ALL_TOKENS}),
pairs AS (
  SELECT a.word AS first_word, b.word AS second_word, count(*) AS o
  FROM tokens a JOIN tokens b ON a.answer_id = b.answer_id AND b.position = a.position + 1
  WHERE a.word NOT IN ({_STOP_LIST}) AND b.word NOT IN ({_STOP_LIST}) GROUP BY 1, 2
),
counts AS (
  SELECT *, CAST(sum(o) OVER (PARTITION BY first_word) AS DOUBLE) AS r, CAST(sum(o) OVER (PARTITION BY second_word) AS DOUBLE) AS c,
         CAST(sum(o) OVER () AS DOUBLE) AS n FROM pairs
),
scored AS (
  SELECT *, 2 * (o * ln(o / (r * c / n))
       + CASE WHEN r > o THEN (r - o) * ln((r - o) / (r * (n - c) / n)) ELSE 0 END
       + CASE WHEN c > o THEN (c - o) * ln((c - o) / ((n - r) * c / n)) ELSE 0 END
       + CASE WHEN n - r - c + o > 0 THEN (n - r - c + o) * ln((n - r - c + o) / ((n - r) * (n - c) / n)) ELSE 0 END) AS score FROM counts
)
SELECT first_word, second_word, CAST(o AS BIGINT) AS frequency, score FROM scored WHERE o > r * c / n AND score > 10.83
"""

_BY_QUESTION = ", ".join(f"arg_min(answer, answer_id) FILTER (upper(question_id) = 'Q{n}' AND answer IS NOT NULL AND answer_id = first_{n}) AS q{n}" for n in range(1, 9))
_FIRST_IDS = ", ".join(f"min(CASE WHEN upper(question_id) = 'Q{n}' THEN answer_id END) OVER (PARTITION BY response_id) AS first_{n}" for n in range(1, 9))

# Every usable survey form once, one column per question.
CONFORMED_FORMS = f"""
WITH forms AS (
  SELECT response_id, min(school_code) AS school_code, min(survey_ts) AS survey_ts, {_BY_QUESTION}, max(first_4) IS NOT NULL AS has_q4
  FROM (SELECT *, {_FIRST_IDS} FROM survey_answers) GROUP BY response_id
  HAVING count(DISTINCT school_code) = 1 AND count(DISTINCT survey_ts) = 1
),
once AS (
  SELECT f.*, s.school_name, s.zone_code FROM forms f JOIN schools s ON s.school_code = f.school_code
  QUALIFY row_number() OVER (PARTITION BY f.school_code, f.survey_ts, q1, q2, q3, q4, q5, q6, q7, q8 ORDER BY response_id) = 1
),
rated AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(q6, {_RATING}, 1), '') AS DOUBLE) AS r6,
         TRY_CAST(nullif(regexp_extract(q7, {_RATING}, 1), '') AS DOUBLE) AS r7 FROM once
)
SELECT response_id, school_code, school_name, zone_code, survey_ts, q1 AS subject, q2 AS technology_use, q3 AS planning_time,
       CASE WHEN has_q4 THEN {_lenient("q4")} END AS minutes_saved, q5 AS profile,
       CASE WHEN isfinite(r6) THEN r6 END AS knowledge, CASE WHEN isfinite(r7) THEN r7 END AS confidence, q8 AS challenges
FROM rated
"""
