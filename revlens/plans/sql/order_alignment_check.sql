WITH h AS (SELECT DISTINCT "order" FROM holdout_predictions),
r AS (SELECT DISTINCT "order" FROM replay_reviews),
m AS (SELECT DISTINCT h."order"
      FROM holdout_predictions h
      JOIN replay_reviews r ON h."order" = r."order" AND h.text = substr(r.text, 1, 100))
SELECT (SELECT count(*) FROM h JOIN r USING ("order"))::BIGINT AS shared_orders,
       (SELECT count(*) FROM m)::BIGINT AS matching,
       (SELECT count(*) FROM h WHERE "order" NOT IN (SELECT "order" FROM r))::BIGINT AS holdout_only,
       (SELECT count(*) FROM r WHERE "order" NOT IN (SELECT "order" FROM h))::BIGINT AS replay_only
