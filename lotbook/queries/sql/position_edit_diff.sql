SELECT id, row_no,
       CASE WHEN stored.id IS NULL THEN 'insert' WHEN row_no IS NULL THEN 'delete' ELSE 'update' END AS action,
       CASE WHEN action = 'update' THEN concat_ws(',',
           if(edit.holder IS DISTINCT FROM stored.holder, 'holder', NULL),
           if(edit.account IS DISTINCT FROM stored.account, 'account', NULL),
           if(edit.sym IS DISTINCT FROM stored.sym, 'sym', NULL),
           if(edit.shares IS DISTINCT FROM stored.shares, 'shares', NULL),
           if(edit.buy_date IS DISTINCT FROM stored.buy_date, 'buy_date', NULL),
           if(edit.buy_price IS DISTINCT FROM stored.buy_price, 'buy_price', NULL),
           if(edit.close_price IS DISTINCT FROM stored.close_price, 'close_price', NULL),
           if(edit.close_date IS DISTINCT FROM stored.close_date, 'close_date', NULL)
       ) END AS changed_fields
FROM ${numbered_edit} edit FULL JOIN ${lot_rows} AS stored USING (id)
WHERE changed_fields IS DISTINCT FROM ''
