-- uses: train_subsets
SELECT id, posting_date, price, subset FROM train_subsets
