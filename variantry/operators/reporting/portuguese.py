"""Brazilian Portuguese translations of all report strings, keyed by the English source text."""

PORTUGUESE = {
    # Headings and labels
    "Experiment report": "Relatório do experimento",
    "Summary": "Resumo",
    "Justification": "Justificativa",
    "Business metrics": "Métricas de negócio",
    "Statistical findings on net revenue": "Achados estatísticos sobre a receita líquida",
    "Final recommendation": "Recomendação final",
    "Risks": "Riscos",
    "Charts": "Gráficos",
    "Narrative": "Narrativa",
    "Partner": "Parceiro",
    "Period": "Período",
    "Variants": "Variantes",
    "Variant": "Variante",
    "Winner": "Vencedora",
    "Recommendation": "Recomendação",
    "Confidence": "Confiança",
    "Metric": "Métrica",
    "%s days": "%s dias",
    "%s by variant": "%s por variante",
    # Metrics
    "Buyers": "Compradores",
    "Sales": "Vendas",
    "Commission": "Comissão",
    "Cashback": "Cashback",
    "Net revenue": "Receita líquida",
    "Buyers per day": "Compradores por dia",
    "Sales per day": "Vendas por dia",
    "Net revenue per day": "Receita líquida por dia",
    "Sales per buyer": "Vendas por comprador",
    "Net revenue per buyer": "Receita líquida por comprador",
    "Commission rate": "Taxa de comissão",
    "Cashback rate": "Taxa de cashback",
    "Net margin": "Margem líquida",
    "Days": "Dias",
    # Recommendations and risks
    "Roll the winning variant out to all users": "Levar a variante vencedora a todos os usuários",
    "Leave things as they are": "Deixar tudo como está",
    "Let the experiment run longer": "Deixar o experimento correr por mais tempo",
    "Favour no variant: the result is inconclusive": "Não favorecer nenhuma variante: o resultado é inconclusivo",
    "None identified.": "Nenhum foi identificado.",
    "The effect is small, so a full roll-out may gain little.": "O efeito é pequeno, e a adoção geral pode render pouco.",
    "The difference is real but may be too slight to repay the cost of switching.": "A diferença é real, mas talvez não pague o custo da troca.",
    "The gap seen so far could be chance.": "A distância vista até aqui pode ser obra do acaso.",
    "Running on unchanged may cost time and show nothing new.": "Seguir sem mudanças pode custar tempo e não mostrar nada de novo.",
    # Findings
    "Welch's t-test": "Teste t de Welch",
    "Mann-Whitney U test": "Teste U de Mann-Whitney",
    "One-way ANOVA": "ANOVA de um fator",
    "Kruskal-Wallis test": "Teste de Kruskal-Wallis",
    "Shapiro-Wilk test of %s: %s.": "Teste de Shapiro-Wilk de %s: %s.",
    "normal": "normal",
    "not normal": "não normal",
    "not run because %s, taken as not normal": "não aplicado porque %s, tida como não normal",
    "the sample is too small": "a amostra é pequena demais",
    "the sample has zero variance": "a amostra tem variância zero",
    "significant": "significativo",
    "not significant": "não significativo",
    "negligible": "desprezível",
    "small": "pequeno",
    "medium": "médio",
    "large": "grande",
    "%s, statistic %s, p = %s, %s": "%s, estatística %s, p = %s, %s",
    "Cohen's d = %s (%s)": "d de Cohen = %s (%s)",
    "All variants: %s.": "Todas as variantes: %s.",
    "%s vs %s: %s. Mean difference %s, %s interval [%s, %s]. %s.": "%s contra %s: %s. Diferença das médias %s, intervalo de %s [%s, %s]. %s.",
    "%s vs %s: %s at the Bonferroni level %s. %s.": "%s contra %s: %s ao nível de Bonferroni %s. %s.",
    # Justifications and the narrative
    "%1$s earns the most, and its lead is both statistically significant (p = %2$s) "
    "and of practical size: the effect is %4$s (Cohen's d = %3$s).": "%1$s rende mais, e sua vantagem é estatisticamente significativa (p = %2$s) "
    "e tem peso na prática: o efeito é %4$s (d de Cohen = %3$s).",
    "The variants differ statistically (p = %2$s), but the effect is %4$s (Cohen's d = %3$s) "
    "and would hardly show in the business.": "As variantes diferem estatisticamente (p = %2$s), mas o efeito é %4$s (d de Cohen = %3$s) "
    "e mal apareceria no negócio.",
    "%1$s is ahead and the gap could matter (Cohen's d = %3$s), "
    "but the data cannot yet tell it from chance (p = %2$s).": "%1$s está à frente e a distância pode importar (d de Cohen = %3$s), "
    "mas os dados ainda não a distinguem do acaso (p = %2$s).",
    "The data cannot tell the variants apart (p = %2$s), and the effect is %4$s.": "Os dados não distinguem as variantes (p = %2$s), e o efeito é %4$s.",
    "The experiment compared %s variants: %s.": "O experimento comparou %s variantes: %s.",
    "**%s** came first, with %s of net revenue from %s buyers, at a net margin of %s.": "**%s** ficou em primeiro lugar, com %s de receita líquida vinda de %s compradores e margem líquida de %s.",
    "Method: %s, p = %s. The difference %s statistically significant.": "Método: %s, p = %s. A diferença %s estatisticamente significativa.",
    "is": "é",
    "is not": "não é",
}
