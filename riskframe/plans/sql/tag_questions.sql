-- Data topics whose keywords each question contains.
-- key: question_id
WITH q AS (SELECT question_id, lower(coalesce(question, '')) AS q FROM assistant_questions)
SELECT question_id, list_filter([
  CASE WHEN contains(q, 'policy') OR contains(q, 'platinum') OR contains(q, 'basic') OR contains(q, 'premium') THEN 'policy' END,
  CASE WHEN contains(q, 'age') OR contains(q, 'old') OR contains(q, 'young') OR contains(q, '60') OR contains(q, 'senior') THEN 'age' END,
  CASE WHEN contains(q, 'chronic') OR contains(q, 'disease') OR contains(q, 'sick') THEN 'chronic' END,
  CASE WHEN contains(q, 'health') OR contains(q, 'score') THEN 'health' END,
  CASE WHEN contains(q, 'driver') OR contains(q, 'factor') OR contains(q, 'important') OR contains(q, 'why') THEN 'drivers' END,
  CASE WHEN contains(q, 'customer') AND (contains(q, 'top') OR contains(q, 'highest') OR contains(q, 'riskiest') OR contains(q, 'list') OR contains(q, 'show') OR contains(q, 'who') OR contains(q, 'which') OR contains(q, 'name') OR contains(q, 'give me')) THEN 'top_customers' END
], lambda x: x IS NOT NULL) AS topics FROM q
