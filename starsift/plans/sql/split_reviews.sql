SELECT review_id,
       (('0x' || left(md5(review_id || ':1234'), 8))::BIGINT % 10000)::INTEGER AS bucket,
       CASE WHEN bucket < 8000 THEN 'train' ELSE 'test' END AS split_name
FROM reviews
