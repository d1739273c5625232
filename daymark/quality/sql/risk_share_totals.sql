SELECT
    book,
    position_date,
    sum(share_of_book) AS total_share,
    (sum(share_of_book) NOT BETWEEN 0.999 AND 1.001) IS TRUE AS is_break
FROM risk_exposure
GROUP BY book, position_date
