SELECT * FROM deed_sales
