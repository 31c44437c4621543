-- Every in-contract usage row priced at list price and at the negotiated product-group discount.
SELECT * FROM priced_usage
